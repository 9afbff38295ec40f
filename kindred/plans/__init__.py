"""End-to-end jobs that read a folder of tables and return or write results."""
