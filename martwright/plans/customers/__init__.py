"""Jobs built on the customer change feed: slowly changing dimensions, bridge tables and behaviour metrics."""
