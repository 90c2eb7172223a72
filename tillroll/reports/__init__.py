"""Jobs that run several analyses and publish the results together."""
