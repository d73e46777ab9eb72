"""Jobs that span all subject areas: full refreshes, drill-across and governance."""
