"""Feed schemas, table and CSV readers, the landed-line parser and staged publication."""
