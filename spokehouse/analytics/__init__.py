"""Analytics on the loaded trips: fleet utilization, the station network, estimates and models."""
