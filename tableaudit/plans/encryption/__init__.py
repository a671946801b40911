"""Jobs for column-level encryption, decryption and key rotation."""
