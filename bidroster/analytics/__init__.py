"""Reports on data quality, rankings, invitations and bidding behaviour."""
