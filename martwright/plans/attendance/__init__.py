"""Jobs that process the training school's badge scans and enrolments."""
