"""Schema-agnostic ``DataFrame -> DataFrame`` operators.

* ``clean``     -- projection, renaming, sentinels, fills, recodes, type compaction
* ``derive``    -- ratio, linear, interaction, flag, delay and interest features
* ``encode``    -- one-hot, target encoding, fixed and quantile bins
* ``relate``    -- joins that keep grain: feature blocks, labels, semi filters
* ``aggregate`` -- spec-driven grouped statistics over segments and horizons
* ``sequence``  -- group statistics on rows, exponential means, latest rows
* ``setops``    -- ordering, stacking and splitting
* ``profile``   -- tables behind the usual profiling charts
* ``model``     -- fitting, selection, scoring and evaluation with MLlib
* ``grouped``   -- a user function per group via Arrow batches
"""
