"""Jobs that process order events: the accumulating snapshot, header and line facts, and reports."""
