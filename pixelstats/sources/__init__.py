"""Sources: image tables, folder listings, manifests and change notifications."""
