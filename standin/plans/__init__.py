"""End-to-end jobs over the hospital-episode tables, and the dataset preset."""
