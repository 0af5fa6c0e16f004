"""Analytics pipelines for each business domain, built from the generic operators.

Every package has the same structure: modules of DataFrame transformations, `jobs` that persist their
results, `queries` that run a transformation or job on an input directory, and `sql`, which defines the
expected results in plain DuckDB SQL for the tests.
"""
