"""Generic DataFrame operators: sequences, hubs, links, satellites, audits, checks."""
