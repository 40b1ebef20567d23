"""DataFrame -> DataFrame transformations; each works on batch and streaming input alike."""
