"""Reading tables and workbooks, and writing results."""
