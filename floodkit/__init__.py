"""floodkit: flood-hazard maps from polygon layers and depth rasters, as Spark jobs."""
