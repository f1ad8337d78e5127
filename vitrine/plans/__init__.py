"""Jobs and pipelines that read the stored tables and compose the operators."""
