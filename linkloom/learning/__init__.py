"""Graph-based models for community detection, link prediction, and spam and link farm detection."""
