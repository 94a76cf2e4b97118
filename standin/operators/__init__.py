"""DataFrame-to-DataFrame steps of the profile, review and generate cycle."""
