-- uses: freshly_staged
FROM freshly_staged
