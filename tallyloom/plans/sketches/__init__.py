"""Single-pass approximate aggregations that shuffle bounded-size sketches instead of rows."""
