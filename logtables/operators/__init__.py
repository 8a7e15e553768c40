"""DataFrame operators: parsing, reports, sessions, graphs and sketches."""
