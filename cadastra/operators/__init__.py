"""Reusable ``DataFrame -> DataFrame`` operators.

``cleaning`` names, validates and deduplicates; ``aggregates`` counts, joins
lookups and orders marts; ``versions`` picks and merges record versions;
``graph`` computes connected components and reachability with iterative
joins whose lineage is cut by reliable checkpoints.
"""
