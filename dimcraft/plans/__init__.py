"""Jobs: read landed tables, run operators, write tables; one function per report or refresh."""
