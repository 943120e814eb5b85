"""linkqa: record-linkage quality analytics on Spark.

Given a table of compared record pairs (here: property deeds of two registries),
linkqa profiles each comparison score, derives match labels from the trusted
parcel identifier, trains and evaluates logistic and random-forest match
classifiers, and publishes nested reports, run logs and models.  Around that core
it keeps the input tables current (latest deed and pair versions, block
membership), scores candidate pairs, audits stored predictions and mines the run
log.  Everything is a DataFrame transformation, so Catalyst plans the work and it
scales with the cluster.
"""

__version__ = "0.1.0"
