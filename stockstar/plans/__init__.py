"""The layers of the warehouse: core loads, operational views, star, reports and checks."""
