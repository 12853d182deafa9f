"""DataFrame transformations for raw detections, features, voting and count errors."""
