"""Column expressions built from native Spark functions, so they run entirely in the JVM.

Expressions applied to dozens of columns are returned as SQL strings (names ending in ``_sql``),
because sending Spark one string to parse is far cheaper than building a tree of ``Column`` calls.
"""
