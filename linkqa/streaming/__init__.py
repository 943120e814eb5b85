"""Structured Streaming jobs: keep the derived tables current as input files land.

Every stream records its progress in a checkpoint folder and writes through an
idempotent sink (a keyed merge, or an overwrite of the micro-batch's own
partition), so a stream stopped at any point and restarted from its checkpoint
neither loses nor duplicates rows.
"""
