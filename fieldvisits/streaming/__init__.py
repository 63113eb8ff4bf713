"""Incremental jobs: landing the visit log as it arrives and keeping the
reports current with Structured Streaming."""
