"""DataFrame transformations shared by the loads, streams and reports."""
