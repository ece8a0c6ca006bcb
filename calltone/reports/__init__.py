"""DataFrame transformations for tone dashboard reports.

Most take tallies (see ``calltone.reports.tallies``) and a list of grouping columns.
"""
