"""DataFrame building blocks: conversion steps, gauge state and skew-safe ordered operations."""
