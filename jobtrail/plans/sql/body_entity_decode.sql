WITH {observations},
content AS (SELECT content_hash, min(content) AS content FROM obs GROUP BY content_hash)
SELECT content_hash,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
    replace(replace(content,
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''),
        '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&mdash;', chr(8212)),
        '&ndash;', chr(8211)), '&rsquo;', chr(8217)), '&lsquo;', chr(8216)),
        '&ldquo;', chr(8220)), '&rdquo;', chr(8221)), '&hellip;', chr(8230)),
        '&bull;', chr(8226)), '&middot;', chr(183)), '&trade;', chr(8482)),
        '&reg;', chr(174)), '&copy;', chr(169)), '&deg;', chr(176)), '&amp;', '&') AS decoded
FROM content
