"""Multi-step jobs whose step order is part of their meaning."""
