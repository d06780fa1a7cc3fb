"""Storage-agnostic operators that take DataFrames and return DataFrames or fitted models.

Operators that scan their input more than once document this and leave caching to the caller, who knows the read cost.
"""
