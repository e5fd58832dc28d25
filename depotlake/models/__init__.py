"""Models trained on sales data and uploaded files."""
