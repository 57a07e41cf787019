"""End-to-end runs: raw feeds to listings, listings to the saved report."""
