"""DataFrame operators that stay parallel under heavy key skew.

Values and conditions are given as Spark SQL expressions. Column names that start with an
underscore are reserved for internal use.
"""
