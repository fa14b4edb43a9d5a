"""Storage-independent DataFrame transformations.

* Feed formats: ``responses``, ``messages``, ``json_objects``, ``export_lines``.
* Dashboard: ``views``, ``summaries``, ``scatter``, ``estimates``.
* Feed monitoring: ``monitoring``, ``offsets``, ``timeliness``, ``reconciliation``.
* Data quality and cleaning: ``quality``, ``cleaning``, ``curation``.
* Time series: ``series``, ``smoothing``, ``local_time``, ``daily_cycle``, ``conditions``, ``exposure``.
* Cross-city analysis: ``regions``, ``coverage``.
* Shared utilities for preserving parallelism on skewed data: ``scaling``.
"""
