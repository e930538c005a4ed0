"""End-to-end jobs: read the tables of a folder, run operators, write results."""
