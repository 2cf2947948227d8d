"""DataFrame transformations.

Raw inputs must match the output of ``flatlens.sources.raw``: the declared schema, with NaN replaced by null.
"""
