"""Till line jobs: sales fact tables, their dimensions, quality checks, file layout and reports."""
