"""Change tracking for listings across feed deliveries."""
