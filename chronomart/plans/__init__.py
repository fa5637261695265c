"""Multi-job pipelines: the end-to-end warehouse run from source to reports, and the recovery drill."""
