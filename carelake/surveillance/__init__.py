"""Case surveillance tables, derived from the combined databases of all clinics.

IDs are unique only within a site, so `site_id` is part of every key. It is used as the sole key only in aggregations,
so very large sites do not cause partition skew.
"""
