"""Pipelines that span multiple lake layers."""
