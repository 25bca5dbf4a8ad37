"""What some of the corpus plans compute, stated a second time in plain DuckDB SQL. The tests compare the two."""

from pathlib import Path

SQL_DIR = Path(__file__).parent
