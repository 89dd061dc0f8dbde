"""DataFrame-to-DataFrame operators over typed samples and intervals."""
