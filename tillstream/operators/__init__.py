"""Generic DataFrame-to-DataFrame operators, independent of the retail domain, paths and storage."""
