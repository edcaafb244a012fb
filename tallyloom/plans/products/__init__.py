"""Product identity resolution, market basket analysis and size mix."""
