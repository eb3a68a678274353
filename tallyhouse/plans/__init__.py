"""Reports and jobs, organized by domain.

In each domain, `jobs` contains the entry points, which take a session and a source folder, read the input and publish
the results. Sibling modules contain the business logic, mostly as DataFrame transformations, and `sql` provides
equivalent DuckDB queries for the tests.
"""
