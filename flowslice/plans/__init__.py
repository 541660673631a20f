"""The core transformations from positions and flows to stays, sub-flows and slices."""
