"""Input readers for tables, directory trees, workbooks, training CSV files and storage notifications."""
