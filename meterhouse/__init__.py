"""Meterhouse turns monthly deliveries of taxi trips into tested, versioned tables and reports, on stock Spark."""
