"""DataFrame -> DataFrame building blocks.

* ``telemetry``  -- snapshots to room rows, measurement rows, pivots and wide room readings.
* ``quality``    -- required-column quarantine, header audits, dedup, the sum gate, dimension joins, medians.
* ``versions``   -- frequency markers, series keys, restatement kinds and latest-version flags.
* ``retail``     -- retail calendar, per-retailer overrides and restatement renames.
* ``routing``    -- naming rules, lake path templates, failure paths and collision numbering.
* ``lake``       -- manifests from paths, trash paths and superseded lake files.
* ``arrivals``   -- expected feed folders, arrival flags and late drops.
* ``regions``    -- device locations, nearest places and moved devices.
* ``clustering`` -- proximity groups and k-means regions.
"""
