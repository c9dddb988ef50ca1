"""The landing area as a stream of arriving archives: incremental Silver,
running month counts and detection of late archives."""
