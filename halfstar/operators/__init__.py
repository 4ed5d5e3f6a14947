"""DataFrame-in, DataFrame-out operators, one package per domain.

Operators that take `ratings` expect valid rows (see `functions.validity.filter_valid_ratings`) unless noted otherwise.
In each package, `queries` applies the operators to the tables in a data directory, and `sql` provides equivalent
reference SQL for the tests.
"""
