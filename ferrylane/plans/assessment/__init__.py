"""Jobs that profile the source data before any changes; they write nothing but reports."""
