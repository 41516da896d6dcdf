"""One function per named query: (spark, table_root) -> DataFrame.

`table_root` is the folder holding one `<table>.parquet` per table. Each
function reads what it needs with declared schemas and returns the lazy
result; nothing is collected.
"""
