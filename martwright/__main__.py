"""Entry point for ``python -m martwright`` and ``spark-submit``."""

from martwright.cli import main

if __name__ == "__main__":
    main()
