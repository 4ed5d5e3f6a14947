"""Byte-pair encoding, decoding and token counts for existing vocabularies."""
