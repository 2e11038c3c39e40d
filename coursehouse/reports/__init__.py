"""Gold reports, defined as functions of the silver tables.

Every fact table is aggregated by its join key before it is joined. Partial aggregation
thus mitigates skew from hot student and course keys, and no join fans out.
"""
