"""Column expressions: dates, money text and fixed-width fields. All run inside Spark's codegen."""
