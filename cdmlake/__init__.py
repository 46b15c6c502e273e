"""cdmlake: load raw clinical extracts into OMOP CDM tables with Spark, then check and analyse them.

Subpackages: ``plans`` (table contracts), ``functions`` (column conversions),
``operators`` (conforming, sweeps, pair counts, joins), ``sources`` (readers
and targets), ``jobs`` (loads and restart-safe jobs), ``analytics``,
``quality`` and ``streaming``. :mod:`cdmlake.runs` runs any job over a folder
of extracts; ``python -m cdmlake`` does the same from the command line.
"""

__version__ = "0.1.0"
