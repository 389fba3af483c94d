"""DataFrame-to-DataFrame transformations.

All operators assume heavy data skew: a single user, creative or duplicated row may account for a third of a table.
"""
