"""Reading feeds, writing tables and keeping the catalog in step with storage."""
