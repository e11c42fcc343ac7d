"""Writers for tables, dated CSV reports and device playlist files."""
