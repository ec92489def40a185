"""Table schemas, record layouts and order types for the device fleet."""
