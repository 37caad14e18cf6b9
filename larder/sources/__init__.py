"""Reading landed inputs and writing records, files, manifests and tables."""
